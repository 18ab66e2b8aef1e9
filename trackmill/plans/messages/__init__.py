"""Topic record processing: decoding, health metrics, compaction, reconciliation and anomaly detection."""
