"""Lookups and filtered queries over a validated dataset.

A dataset is three tables: entities, attributes and records. Names resolve to
ids in one small job per dimension, so the ids reach the record scan as
literals and prune row groups; the rest of a query is one lazy filter, two
joins and a projection.
"""

from __future__ import annotations

import uuid as _uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eavtide.functions.uuids import canonical_uuid_text
from eavtide.workspace import broadcast_if_bounded

RESULT_COLUMNS = ("datetime", "entity_name", "attribute_name", "record_value")


class NameNotFoundError(ValueError):
    """A search term matched no dimension row."""


def _cast_term(term: object) -> str:
    # Names are stored as text, so any term is compared as its text.
    return term if isinstance(term, str) else str(term)


def _canonical_id(value: object, what: str) -> str:
    text = str(value) if isinstance(value, _uuid.UUID) else value
    if not isinstance(text, str):
        raise TypeError(f"{what} id must be a UUID or its text, got {type(value).__name__}")
    try:
        return canonical_uuid_text(text)
    except ValueError as exc:
        raise ValueError(f"{what} id must be a valid UUID: {value!r}") from exc


class Dataset:
    """Entity, attribute and record tables plus the queries a user runs on them.

    ``order`` names the dimension column giving stored row order; the first
    stored row wins when a name occurs twice.
    """

    def __init__(
        self,
        entity: DataFrame,
        attribute: DataFrame,
        record: DataFrame,
        order: str = "seq",
        attribute_broadcast_rows: int = 100_000,
    ):
        self.entity = entity
        self.attribute = attribute
        self.record = record
        self.order = order
        self._attribute_broadcast_rows = attribute_broadcast_rows
        self._attribute_side: DataFrame | None = None

    # ---- name resolution -------------------------------------------------

    def _resolve(self, table: DataFrame, name_col: str, id_col: str, terms: Sequence[object]) -> dict[str, str]:
        wanted = sorted({_cast_term(t) for t in terms})
        if not wanted:
            return {}
        found = (
            table.where(F.col(name_col).isin(wanted))
            .groupBy(name_col)
            .agg(F.min_by(id_col, self.order).alias(id_col))
            .collect()
        )
        resolved = {row[name_col]: row[id_col] for row in found}
        missing = [t for t in wanted if t not in resolved]
        if missing:
            label = name_col.split("_")[0]
            raise NameNotFoundError(f"no {label} named {missing[0]!r}")
        return resolved

    def resolve_entities(self, names: Sequence[object]) -> dict[str, str]:
        """Map each name to the id of its first stored entity row; unknown names raise."""
        return self._resolve(self.entity, "entity_name", "entity_uuid", names)

    def resolve_attributes(self, names: Sequence[object]) -> dict[str, str]:
        """Map each name to the id of its first stored attribute row; terms are not lower-cased."""
        return self._resolve(self.attribute, "attribute_name", "attribute_uuid", names)

    def entity_id(self, term: object) -> str:
        term = _cast_term(term)
        return self.resolve_entities([term])[term]

    def attribute_id(self, term: object) -> str:
        term = _cast_term(term)
        return self.resolve_attributes([term])[term]

    # ---- joins ---------------------------------------------------------------

    def _attribute_names(self) -> DataFrame:
        # The size check is one small job; do it once per dataset.
        if self._attribute_side is None:
            names = self.attribute.select("attribute_uuid", "attribute_name")
            self._attribute_side = broadcast_if_bounded(names, self._attribute_broadcast_rows)
        return self._attribute_side

    def _entity_names(self) -> DataFrame:
        # Entities may be many; the planner and AQE choose the join from sizes.
        return self.entity.select("entity_uuid", "entity_name")

    def denormalize(self, records: DataFrame) -> DataFrame:
        """Replace ids with names by inner joins; an id on two dimension rows gives two rows."""
        return (
            records.join(self._entity_names(), "entity_uuid")
            .join(self._attribute_names(), "attribute_uuid")
            .select(*RESULT_COLUMNS)
        )

    # ---- describe ------------------------------------------------------------

    def describe_entity(self, entity_id: object) -> DataFrame:
        """Every (attribute_name, record_value) of one entity at all dates; unknown ids give no rows."""
        eid = _canonical_id(entity_id, "entity")
        return (
            self.record.where(F.col("entity_uuid") == F.lit(eid))
            .join(self._attribute_names(), "attribute_uuid")
            .select("attribute_name", "record_value")
        )

    def describe_attribute(self, attribute_id: object) -> DataFrame:
        """Every (entity_name, record_value) of one attribute at all dates; unknown ids give no rows."""
        aid = _canonical_id(attribute_id, "attribute")
        return (
            self.record.where(F.col("attribute_uuid") == F.lit(aid))
            .join(self._entity_names(), "entity_uuid")
            .select("entity_name", "record_value")
        )

    def entities_with_attribute(self, attribute: object) -> DataFrame:
        """Entity rows having at least one record of the attribute (a name, or an id as UUID)."""
        if isinstance(attribute, _uuid.UUID):
            aid = _canonical_id(attribute, "attribute")
        else:
            aid = self.attribute_id(attribute)
        # Distinct first: the partial aggregate collapses a hot entity before the shuffle.
        holders = (
            self.record.where(F.col("attribute_uuid") == F.lit(aid))
            .select("entity_uuid")
            .distinct()
        )
        return self.entity.join(holders, "entity_uuid", "left_semi").select("entity_uuid", "entity_name")

    # ---- listings ------------------------------------------------------------

    def list_entities(self) -> DataFrame:
        return self.entity.select("entity_name", "entity_description")

    def list_attributes(self) -> DataFrame:
        return self.attribute.select("attribute_name", "attribute_description")

    def list_values(self) -> DataFrame:
        return self.record.select("record_value")

    # ---- query ---------------------------------------------------------------

    def _id_filter(self, column: str, value: object, resolve, what: str):
        if value is None:
            return None
        if isinstance(value, _uuid.UUID):
            return F.col(column) == F.lit(_canonical_id(value, what))
        if isinstance(value, str):
            return F.col(column) == F.lit(resolve([value])[value])
        if isinstance(value, (list, tuple)):
            ids = sorted(set(resolve(list(value)).values()))
            return F.col(column).isin(ids) if ids else F.lit(False)
        raise TypeError(f"{what} filter must be a name, a list of names or a UUID, got {type(value).__name__}")

    def query(
        self,
        entity: str | Sequence[str] | _uuid.UUID | None = None,
        attribute: str | Sequence[str] | _uuid.UUID | None = None,
        after_date: str | None = None,
        before_date: str | None = None,
        entity_id: str | _uuid.UUID | None = None,
        attribute_id: str | _uuid.UUID | None = None,
    ) -> DataFrame:
        """Records matching every given filter, with names in place of ids.

        ``entity`` and ``attribute`` take a name, a list of names (an empty
        list matches nothing) or a UUID; ``entity_id`` and ``attribute_id``
        take an id in any UUID spelling. Date bounds are strict and compare
        as text, so ``after_date="2024"`` keeps ``2024-01``.
        """
        conditions = [
            self._id_filter("entity_uuid", entity, self.resolve_entities, "entity"),
            self._id_filter("attribute_uuid", attribute, self.resolve_attributes, "attribute"),
        ]
        if entity_id is not None:
            conditions.append(F.col("entity_uuid") == F.lit(_canonical_id(entity_id, "entity")))
        if attribute_id is not None:
            conditions.append(F.col("attribute_uuid") == F.lit(_canonical_id(attribute_id, "attribute")))
        for bound, op in ((after_date, "gt"), (before_date, "lt")):
            if bound is None:
                continue
            if not isinstance(bound, str):
                raise TypeError("date bounds are compared as text and must be strings")
            conditions.append(F.col("datetime") > F.lit(bound) if op == "gt" else F.col("datetime") < F.lit(bound))
        records = self.record
        for cond in conditions:
            if cond is not None:
                records = records.where(cond)
        return self.denormalize(records)
