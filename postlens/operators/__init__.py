"""DataFrame operators: decoding, trends, snapshot summaries, text chains,
features, topic models, topic reports and model selection."""
