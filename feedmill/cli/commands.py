"""CLI command registry. Jobs that already accept paths are registered without a wrapper."""

from __future__ import annotations

from feedmill.cli import browse, learning, streams, upkeep
from feedmill.jobs import (
    archive,
    catalogue,
    enrich,
    export,
    incremental,
    ingest,
    mart,
    staff,
    synthetic,
    words,
)

COMMANDS = {
    "ingest-impressions": ingest.ingest_impressions,
    "ingest-by-source": ingest.ingest_by_source,
    "load-countries": ingest.load_countries,
    "load-advertisers": ingest.load_advertisers,
    "apply-schema": ingest.apply_schema,
    "conform-feeds": ingest.conform_feeds,
    "replay-quarantine": ingest.replay_quarantine,
    "load-new-files": incremental.load_new_files,
    "archive-batch": archive.archive_batch,
    "enrich-impressions": enrich.enrich_impressions,
    "load-reporting-mart": mart.load_reporting_mart,
    "enrich-employees": staff.enrich_employees,
    "lookup-positional": staff.lookup_positional,
    "add-header": staff.add_header,
    "flatten-to-jsonl": catalogue.flatten_to_jsonl,
    "flatten-to-csv": catalogue.flatten_to_csv,
    "redelimit": export.redelimit_files,
    "word-count-text": words.word_count_text,
    "word-count-table": words.word_count_table,
    "generate-impressions": synthetic.generate_impressions,
    "generate-advertisers": synthetic.generate_advertisers,
    "generate-countries": synthetic.generate_countries,
    "export-impressions": upkeep.export_impressions,
    "store-impressions": upkeep.store_impressions,
    "restate-day": upkeep.restate_day,
    "compact-impressions": upkeep.compact_impressions,
    "extract-dimensions": upkeep.extract_dimensions,
    "merge-feed": upkeep.merge_feed,
    "merge-daily-counts": upkeep.merge_daily_counts,
    "upsert-advertisers": upkeep.upsert_advertisers,
    "advertiser-history": upkeep.advertiser_history,
    "append-enriched": upkeep.append_enriched,
    "backfill-advertisers": upkeep.backfill_advertisers,
    "stream-ingest": streams.stream_ingest,
    "stream-enrich": streams.stream_enrich,
    "stream-word-count": streams.stream_word_count,
    "stream-window-counts": streams.stream_window_counts,
    "stream-late-split": streams.stream_late_split,
    "stream-sessions": streams.stream_sessions,
    "stream-dedupe": streams.stream_dedupe,
    "stream-delivery-alerts": streams.stream_delivery_alerts,
    "stream-match-feeds": streams.stream_match_feeds,
    "stream-upsert-advertisers": streams.stream_upsert_advertisers,
    "train": learning.train,
    "predict": learning.predict,
    "train-audiences": learning.train_audiences,
    "assign-audiences": learning.assign_audiences,
    "plans": browse.list_plans,
    "run": browse.run_plan,
    "read-table": browse.read_table,
    "list-unused": browse.list_unused,
    "show-quarantine": browse.show_quarantine,
    "show-schema": browse.show_schema,
    "propose-schema": browse.propose_schema,
}
