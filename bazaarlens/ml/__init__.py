"""Customer-satisfaction models: splitting, preprocessing, training, evaluation, diagnostics."""
