"""Table operators: replies, ordering and context, the model fold, dashboards, audits."""
