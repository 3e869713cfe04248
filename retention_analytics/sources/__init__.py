"""Input tables: declared schemas, readers and the CSV export."""

from retention_analytics.sources.tables import (
    LEXICON_SCHEMA,
    PRACTICE_TRACES_SCHEMA,
    RECALL_PREDICTIONS_SCHEMA,
    read_lexicon,
    read_practice_traces,
    read_recall_predictions,
    table_path,
)

__all__ = [
    "LEXICON_SCHEMA",
    "PRACTICE_TRACES_SCHEMA",
    "RECALL_PREDICTIONS_SCHEMA",
    "read_lexicon",
    "read_practice_traces",
    "read_recall_predictions",
    "table_path",
]
