"""DataFrame-to-DataFrame operators: featurisation, metrics, classifiers, the
regression tree and learning from experience."""
