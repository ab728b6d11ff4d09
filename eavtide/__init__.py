"""eavtide: time-stamped entity-attribute-value data on Spark.

Reshape raw sources into entity, attribute and record tables, clean and
validate them per transform job, and query them by entity, attribute and
date, all as Spark DataFrame jobs.
"""

from eavtide.operators.lookup import Dataset, NameNotFoundError
from eavtide.operators.reshape import SourceMapping
from eavtide.sources.files import Source, read_file
from eavtide.transform import ChunkFunction, ValidationFailed, transform, validate_tables

__all__ = [
    "ChunkFunction",
    "Dataset",
    "NameNotFoundError",
    "Source",
    "SourceMapping",
    "ValidationFailed",
    "read_file",
    "transform",
    "validate_tables",
]
__version__ = "0.1.0"
