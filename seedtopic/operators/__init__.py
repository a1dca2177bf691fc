"""DataFrame operators: corpus steps, snapshots, neighbours, labels, metrics,
sketches and classification."""
