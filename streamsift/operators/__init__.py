"""DataFrame operators: articles, language, traffic, cells, offsets, counters, words."""
