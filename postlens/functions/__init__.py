"""Column-level building blocks: envelope descriptors, time parsing, text
expressions, stop-word lists and the Porter stemmer."""
