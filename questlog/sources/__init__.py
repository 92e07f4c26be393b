"""Sources and sinks: topic rows, transcripts, recordings and served tables."""
