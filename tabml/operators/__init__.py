"""DataFrame operators: profiles, cleaning, encoding, moments, ranking, training, evaluation."""
