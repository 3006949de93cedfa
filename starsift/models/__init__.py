"""Rating prediction models, hyperparameter tuning, evaluation and top-N recommendations."""
