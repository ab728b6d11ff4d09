"""Every runnable job by name, with its DuckDB reference statement where one states the result.

Run one from the command line with ``python -m eavtide NAME DATA_DIR``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eavtide.plans import analytics, files, ingest, jobs, mending, stored, streams

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "resolve_entity_name": stored.resolve_entity_name,
    "resolve_attribute_name": stored.resolve_attribute_name,
    "describe_entity": stored.describe_entity,
    "describe_attribute": stored.describe_attribute,
    "entities_with_attribute": stored.entities_with_attribute,
    "list_entities": stored.list_entities,
    "list_attributes": stored.list_attributes,
    "list_values": stored.list_values,
    "query_entity_name": stored.query_entity_name,
    "query_entity_uuid": stored.query_entity_uuid,
    "query_entity_list": stored.query_entity_list,
    "query_attribute_name": stored.query_attribute_name,
    "query_attribute_uuid": stored.query_attribute_uuid,
    "query_attribute_list": stored.query_attribute_list,
    "query_after": stored.query_after,
    "query_before": stored.query_before,
    "query_combined": stored.query_combined,
    "query_denormalize": stored.query_denormalize,
    "latest_value_per_series": analytics.latest_value_per_series,
    "value_as_of": analytics.value_as_of,
    "series_summary": analytics.series_summary,
    "attribute_profile": analytics.attribute_profile,
    "value_kind_conflicts": analytics.value_kind_conflicts,
    "pivot_records_wide": analytics.pivot_records_wide,
    "monthly_record_counts": analytics.monthly_record_counts,
    "daily_numeric_rollup": analytics.daily_numeric_rollup,
    "entity_activity_span": analytics.entity_activity_span,
    "top_entities_per_attribute": analytics.top_entities_per_attribute,
    "invalid_calendar_dates": analytics.invalid_calendar_dates,
    "approx_distinct_entities_per_attribute": analytics.approx_distinct_entities_per_attribute,
    "approx_numeric_quantiles": analytics.approx_numeric_quantiles,
    "sample_records": analytics.sample_records,
    "dimension_collisions": analytics.dimension_collisions,
    "reading_gaps": analytics.reading_gaps,
    "unit_conflicts": analytics.unit_conflicts,
    "value_jumps": analytics.value_jumps,
    "attribute_correlations": analytics.attribute_correlations,
    "monthly_uptime": analytics.monthly_uptime,
    "explain_faults": analytics.explain_faults,
    "thin_old_records": analytics.thin_old_records,
    "check_entity_not_null": jobs.check_entity_not_null,
    "check_attribute_not_null": jobs.check_attribute_not_null,
    "check_record_keys_not_null": jobs.check_record_keys_not_null,
    "check_record_unique": jobs.check_record_unique,
    "check_datetime_format": jobs.check_datetime_format,
    "check_value_types": jobs.check_value_types,
    "drop_null_values": jobs.drop_null_values,
    "canonicalize_uuids": jobs.canonicalize_uuids,
    "dedup_entities": jobs.dedup_entities,
    "dedup_attributes": jobs.dedup_attributes,
    "report_duplicate_entities": jobs.report_duplicate_entities,
    "report_duplicate_attributes": jobs.report_duplicate_attributes,
    "validate_job_outputs": jobs.validate_job_outputs,
    "validate_entity_table": jobs.validate_entity_table,
    "validate_attribute_table": jobs.validate_attribute_table,
    "validate_record_table": jobs.validate_record_table,
    "validate_references": jobs.validate_references,
    "publish_clean_jobs": jobs.publish_clean_jobs,
    "upsert_jobs_into_dataset": jobs.upsert_jobs_into_dataset,
    "transform_run_status": jobs.transform_run_status,
    "resume_interrupted_transforms": jobs.resume_interrupted_transforms,
    "audit_chunk_deliveries": jobs.audit_chunk_deliveries,
    "job_outcomes": jobs.job_outcomes,
    "audit_value_changes": jobs.audit_value_changes,
    "salvage_jobs": mending.salvage_jobs,
    "mend_stored_dataset": mending.mend_stored_dataset,
    "build_dataset_from_sources": mending.build_dataset_from_sources,
    "reshape_wide_source": ingest.reshape_wide_source,
    "reshape_long_source": ingest.reshape_long_source,
    "source_key_conflicts": ingest.source_key_conflicts,
    "assign_source_chunks": ingest.assign_source_chunks,
    "transform_chunks_with_function": ingest.transform_chunks_with_function,
    "ingest_sources_to_dataset": ingest.ingest_sources_to_dataset,
    "validate_stored_dataset": ingest.validate_stored_dataset,
    "link_entity_spellings": jobs.link_entity_spellings,
    "scan_landing_files": files.scan_landing_files,
    "profile_landing_files": files.profile_landing_files,
    "ingest_landing_files": files.ingest_landing_files,
    "export_dataset": files.export_dataset,
    "stream_ingest_sensor_feed": streams.stream_ingest_sensor_feed,
    "stream_ingest_landing_files": streams.stream_ingest_landing_files,
    "stream_job_check_counts": streams.stream_job_check_counts,
    "stream_latest_feed_values": streams.stream_latest_feed_values,
    "stream_daily_metrics": streams.stream_daily_metrics,
}

REFERENCE_SQL: dict[str, str] = {
    "resolve_entity_name": stored.RESOLVE_ENTITY_NAME_SQL,
    "resolve_attribute_name": stored.RESOLVE_ATTRIBUTE_NAME_SQL,
    "describe_entity": stored.DESCRIBE_ENTITY_SQL,
    "describe_attribute": stored.DESCRIBE_ATTRIBUTE_SQL,
    "entities_with_attribute": stored.ENTITIES_WITH_ATTRIBUTE_SQL,
    "list_entities": stored.LIST_ENTITIES_SQL,
    "list_attributes": stored.LIST_ATTRIBUTES_SQL,
    "list_values": stored.LIST_VALUES_SQL,
    "query_entity_name": stored.QUERY_ENTITY_NAME_SQL,
    "query_entity_uuid": stored.QUERY_ENTITY_UUID_SQL,
    "query_entity_list": stored.QUERY_ENTITY_LIST_SQL,
    "query_attribute_name": stored.QUERY_ATTRIBUTE_NAME_SQL,
    "query_attribute_uuid": stored.QUERY_ATTRIBUTE_UUID_SQL,
    "query_attribute_list": stored.QUERY_ATTRIBUTE_LIST_SQL,
    "query_after": stored.QUERY_AFTER_SQL,
    "query_before": stored.QUERY_BEFORE_SQL,
    "query_combined": stored.QUERY_COMBINED_SQL,
    "query_denormalize": stored.QUERY_DENORMALIZE_SQL,
    "latest_value_per_series": analytics.LATEST_VALUE_PER_SERIES_SQL,
    "value_as_of": analytics.VALUE_AS_OF_SQL,
    "series_summary": analytics.SERIES_SUMMARY_SQL,
    "attribute_profile": analytics.ATTRIBUTE_PROFILE_SQL,
    "value_kind_conflicts": analytics.VALUE_KIND_CONFLICTS_SQL,
    "pivot_records_wide": analytics.PIVOT_RECORDS_WIDE_SQL,
    "monthly_record_counts": analytics.MONTHLY_RECORD_COUNTS_SQL,
    "daily_numeric_rollup": analytics.DAILY_NUMERIC_ROLLUP_SQL,
    "entity_activity_span": analytics.ENTITY_ACTIVITY_SPAN_SQL,
    "top_entities_per_attribute": analytics.TOP_ENTITIES_PER_ATTRIBUTE_SQL,
    "invalid_calendar_dates": analytics.INVALID_CALENDAR_DATES_SQL,
    "dimension_collisions": analytics.DIMENSION_COLLISIONS_SQL,
    "reading_gaps": analytics.READING_GAPS_SQL,
    "unit_conflicts": analytics.UNIT_CONFLICTS_SQL,
    "value_jumps": analytics.VALUE_JUMPS_SQL,
    "attribute_correlations": analytics.ATTRIBUTE_CORRELATIONS_SQL,
    "monthly_uptime": analytics.MONTHLY_UPTIME_SQL,
    "explain_faults": analytics.EXPLAIN_FAULTS_SQL,
    "thin_old_records": analytics.THIN_OLD_RECORDS_SQL,
    "check_entity_not_null": jobs.CHECK_ENTITY_NOT_NULL_SQL,
    "check_attribute_not_null": jobs.CHECK_ATTRIBUTE_NOT_NULL_SQL,
    "check_record_keys_not_null": jobs.CHECK_RECORD_KEYS_NOT_NULL_SQL,
    "check_record_unique": jobs.CHECK_RECORD_UNIQUE_SQL,
    "check_datetime_format": jobs.CHECK_DATETIME_FORMAT_SQL,
    "check_value_types": jobs.CHECK_VALUE_TYPES_SQL,
    "drop_null_values": jobs.DROP_NULL_VALUES_SQL,
    "canonicalize_uuids": jobs.CANONICALIZE_UUIDS_SQL,
    "dedup_entities": jobs.DEDUP_ENTITIES_SQL,
    "dedup_attributes": jobs.DEDUP_ATTRIBUTES_SQL,
    "report_duplicate_entities": jobs.REPORT_DUPLICATE_ENTITIES_SQL,
    "report_duplicate_attributes": jobs.REPORT_DUPLICATE_ATTRIBUTES_SQL,
    "validate_job_outputs": jobs.VALIDATE_JOB_OUTPUTS_SQL,
    "validate_entity_table": jobs.VALIDATE_ENTITY_TABLE_SQL,
    "validate_attribute_table": jobs.VALIDATE_ATTRIBUTE_TABLE_SQL,
    "validate_record_table": jobs.VALIDATE_RECORD_TABLE_SQL,
    "validate_references": jobs.VALIDATE_REFERENCES_SQL,
    "publish_clean_jobs": jobs.PUBLISH_CLEAN_JOBS_SQL,
    "upsert_jobs_into_dataset": jobs.UPSERT_JOBS_INTO_DATASET_SQL,
    "transform_run_status": jobs.TRANSFORM_RUN_STATUS_SQL,
    "resume_interrupted_transforms": jobs.RESUME_INTERRUPTED_TRANSFORMS_SQL,
    "job_outcomes": jobs.JOB_OUTCOMES_SQL,
    "audit_value_changes": jobs.AUDIT_VALUE_CHANGES_SQL,
    "audit_chunk_deliveries": jobs.AUDIT_CHUNK_DELIVERIES_SQL,
    "salvage_jobs": mending.SALVAGE_JOBS_SQL,
    "mend_stored_dataset": mending.MEND_STORED_DATASET_SQL,
    "build_dataset_from_sources": mending.BUILD_DATASET_FROM_SOURCES_SQL,
    "reshape_wide_source": ingest.RESHAPE_WIDE_SOURCE_SQL,
    "reshape_long_source": ingest.RESHAPE_LONG_SOURCE_SQL,
    "source_key_conflicts": ingest.SOURCE_KEY_CONFLICTS_SQL,
    "assign_source_chunks": ingest.ASSIGN_SOURCE_CHUNKS_SQL,
    "ingest_sources_to_dataset": ingest.INGEST_SOURCES_TO_DATASET_SQL,
    "validate_stored_dataset": ingest.VALIDATE_STORED_DATASET_SQL,
    "link_entity_spellings": jobs.LINK_ENTITY_SPELLINGS_SQL,
    "stream_ingest_sensor_feed": streams.STREAM_INGEST_SENSOR_FEED_SQL,
    "stream_job_check_counts": streams.STREAM_JOB_CHECK_COUNTS_SQL,
    "stream_latest_feed_values": streams.STREAM_LATEST_FEED_VALUES_SQL,
    "stream_daily_metrics": streams.STREAM_DAILY_METRICS_SQL,
}
