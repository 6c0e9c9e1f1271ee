"""DataFrame operators: summaries, dedupe, joins, Bloom filters, filters, ranking, routing,
sessions, connected components, sketches and text classification."""
