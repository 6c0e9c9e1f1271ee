"""Building training corpora for language models from document, page and vector tables."""
