"""Map each plan that has a SQL equivalent to its reference query."""

from feedmill.plans import (
    conversion,
    conversion_sql,
    enrichment,
    enrichment_sql,
    loading,
    loading_sql,
    maintenance,
    maintenance_sql,
    primitives,
    primitives_sql,
    quality,
    quality_sql,
    reporting,
    reporting_sql,
    streams,
    streams_sql,
    words,
    words_sql,
)

REFERENCE_SQL_BY_PLAN = {
    loading.ingest_impressions: loading_sql.WINDOWED_IMPRESSIONS,
    loading.ingest_by_source: loading_sql.CONTROL_TOTALS,
    loading.load_countries: loading_sql.LOADED_COUNTRIES,
    loading.load_advertisers: loading_sql.LOADED_ADVERTISERS,
    loading.apply_schema: loading_sql.TYPED_IMPRESSIONS,
    loading.conform_columns: loading_sql.CONFORMED_FEEDS,
    loading.replay_quarantine: loading_sql.REPLAYED_LINES,
    loading.load_new_files: loading_sql.FILE_LEDGER,
    loading.archive_batch: loading_sql.ARCHIVED_LINES,
    enrichment.enrich_impressions: enrichment_sql.ENRICHED_IMPRESSIONS,
    enrichment.enrich_quoted_feed: enrichment_sql.ENRICHED_QUOTED_FEED,
    enrichment.load_reporting_mart: enrichment_sql.DAILY_REPORT,
    enrichment.enrich_star: enrichment_sql.STAR_ENRICHED_IMPRESSIONS,
    enrichment.enrich_as_of: enrichment_sql.ADVERTISER_AS_OF_IMPRESSION,
    enrichment.backfill_advertisers: enrichment_sql.BACKFILLED_IMPRESSIONS,
    enrichment.enrich_employees: enrichment_sql.EMPLOYEES_WITH_DEPARTMENT,
    enrichment.lookup_positional: enrichment_sql.POSITIONAL_RECORDS,
    conversion.flatten_to_jsonl: conversion_sql.FLAT_CATALOGUE,
    conversion.flatten_to_csv: conversion_sql.CATALOGUE_CSV_LINES,
    conversion.explode_catalogue: conversion_sql.CATALOGUE_ITEMS,
    conversion.head_rows: conversion_sql.FIRST_CATALOGUE_LINES,
    conversion.export_impressions_csv: conversion_sql.IMPRESSION_CSV_LINES,
    conversion.redelimit: conversion_sql.PIPE_SEPARATED_LINES,
    conversion.union_all: conversion_sql.EMPLOYEES_WITH_HEADER,
    conversion.explode_fields: conversion_sql.EMPLOYEE_FIELD_VALUES,
    words.word_count_text: words_sql.WORD_COUNT_LINES,
    words.word_count_table: words_sql.WORD_COUNTS,
    words.top_words_per_file: words_sql.TOP_WORDS_PER_FILE,
    maintenance.distinct_rows: maintenance_sql.DISTINCT_IMPRESSIONS,
    maintenance.dedupe_impressions: maintenance_sql.LATEST_DELIVERIES,
    maintenance.assign_user_keys: maintenance_sql.USER_KEYS,
    maintenance.restate_day: maintenance_sql.RESTATED_DAYS,
    maintenance.extract_dimensions: maintenance_sql.DIMENSION_MEMBERS,
    maintenance.merge_impression_feed: maintenance_sql.MERGED_IMPRESSIONS,
    maintenance.merge_daily_counts: maintenance_sql.DAILY_COUNTS,
    maintenance.upsert_advertisers: maintenance_sql.UPSERTED_ADVERTISERS,
    maintenance.advertiser_history: maintenance_sql.ADVERTISER_VERSIONS,
    maintenance.group_values: maintenance_sql.NAMES_PER_ADVERTISER,
    quality.feed_quality_report: quality_sql.FILE_QUALITY,
    quality.quarantine_report: quality_sql.REJECTION_REASONS,
    quality.feed_drift_report: quality_sql.LOAD_DRIFT,
    quality.propose_schema: quality_sql.PROPOSED_SCHEMA,
    quality.reconcile_feed: quality_sql.FEED_DIFFERENCES,
    quality.column_profile: quality_sql.COLUMN_PROFILES,
    quality.traffic_gaps: quality_sql.TRAFFIC_GAPS,
    quality.arrival_lag_report: quality_sql.ARRIVAL_LAGS,
    quality.lookup_miss_report: quality_sql.UNMATCHED_KEYS,
    quality.dimension_key_conflicts: quality_sql.DUPLICATE_KEYS,
    quality.country_name_mismatches: quality_sql.COUNTRY_NAME_MISMATCHES,
    quality.match_advertiser_names: quality_sql.ADVERTISER_NAME_MATCHES,
    quality.advertiser_identity_groups: quality_sql.ADVERTISER_GROUPS,
    quality.catalogue_changes: quality_sql.CATALOGUE_CHANGES,
    reporting.impressions_by_country_advertiser: reporting_sql.IMPRESSIONS_BY_COUNTRY_ADVERTISER,
    reporting.tumbling_window: reporting_sql.WINDOW_SUMMARY,
    reporting.geo_rollup: reporting_sql.GEO_ROLLUP,
    reporting.top_advertisers_per_country: reporting_sql.TOP_ADVERTISERS_PER_COUNTRY,
    reporting.order_delivery: reporting_sql.ORDER_DELIVERY,
    reporting.browser_os_mix: reporting_sql.BROWSER_OS_MIX,
    reporting.traffic_profile: reporting_sql.TRAFFIC_PROFILE,
    reporting.impressions_by_language: reporting_sql.IMPRESSIONS_BY_LANGUAGE,
    reporting.reach_frequency: reporting_sql.REACH_FREQUENCY,
    reporting.frequency_cap_breaches: reporting_sql.FREQUENCY_CAP_BREACHES,
    reporting.user_sessions: reporting_sql.USER_SESSIONS,
    reporting.targeting_pair_counts: reporting_sql.TARGETING_PAIR_COUNTS,
    reporting.frequent_segment_sets: reporting_sql.FREQUENT_SEGMENT_SETS,
    reporting.reserve_price_by_buyer: reporting_sql.RESERVE_PRICE_BY_BUYER,
    reporting.department_payroll: reporting_sql.DEPARTMENT_PAYROLL,
    streams.stream_ingest: loading_sql.WINDOWED_IMPRESSIONS,
    streams.stream_enrich: enrichment_sql.ENRICHED_IMPRESSIONS,
    streams.stream_word_count: words_sql.WORD_COUNTS,
    streams.stream_window_counts: streams_sql.ADVERTISER_WINDOW_COUNTS,
    streams.stream_late_split: streams_sql.ON_TIME_SLIDING_COUNTS,
    streams.stream_sessions: streams_sql.SESSIONS,
    streams.stream_dedupe: streams_sql.FIRST_DELIVERIES,
    streams.stream_delivery_alerts: streams_sql.DELIVERY_ALERTS,
    streams.stream_match_feeds: streams_sql.FEED_MATCHES,
    streams.stream_upsert_advertisers: streams_sql.LATEST_ADVERTISER_LOADS,
    primitives.read_jsonl: primitives_sql.CATALOGUE_PARSE_RESULTS,
    primitives.from_rows: primitives_sql.HEADER_LINE_FLAGS,
    primitives.write_text: primitives_sql.TEXT_LINES,
    primitives.write_jsonl: primitives_sql.ADVERTISER_ROWS,
    primitives.write_csv: primitives_sql.ADVERTISER_CSV_LINES,
    primitives.write_stages: primitives_sql.ENRICHMENT_STAGE_SIZES,
    primitives.append_table: primitives_sql.ADVERTISERS_LOADED_TWICE,
    primitives.route_output: primitives_sql.ADVERTISERS_PER_DESTINATION,
    primitives.split_fields: primitives_sql.COMMA_SEPARATED_FIELDS,
    primitives.extract_fields: primitives_sql.EXTRACTED_FIELDS,
    primitives.name_fields: primitives_sql.NAMED_ADVERTISER_FIELDS,
    primitives.typed_record: primitives_sql.TYPED_EMPLOYEES,
    primitives.key_by: primitives_sql.IMPRESSIONS_KEYED_BY_COUNTRY,
    primitives.drop_fields: primitives_sql.CATALOGUE_WITHOUT_EMOJI,
    primitives.join_arrays: primitives_sql.JOINED_CATALOGUE_ARRAYS,
    primitives.row_index: primitives_sql.NUMBERED_TEXT_LINES,
    primitives.skip_rows: primitives_sql.CATALOGUE_AFTER_FIRST_LINE,
    primitives.zero_pad: primitives_sql.PADDED_CATALOGUE_IDS,
    primitives.unique_by_key: primitives_sql.LAST_ADVERTISER_ROWS,
    primitives.lookup_left: primitives_sql.IMPRESSION_COUNTRIES,
    primitives.lookup_default: primitives_sql.IMPRESSION_ADVERTISERS,
    primitives.lookup_strict: primitives_sql.EMPLOYEE_DEPARTMENT_NAMES,
    primitives.sum_by_key: primitives_sql.SALARIES_PER_COUNTRY,
    primitives.explode_words: primitives_sql.WORDS_PER_LINE,
    primitives.format_pair: primitives_sql.SITE_COUNT_LINES,
    primitives.strip_non_ascii: primitives_sql.ASCII_TEXT_LINES,
    primitives.join_fields: primitives_sql.UNQUOTED_ADVERTISER_LINES,
}
