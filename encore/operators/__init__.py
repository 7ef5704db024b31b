"""DataFrame operators: cleaning, splitting, indexing, sampling, models,
top-k lists, evaluation and tuning."""
