"""Learning: sampling, feature preparation, tree-ensemble models, tuning and metrics."""
