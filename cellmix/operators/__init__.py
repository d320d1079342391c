"""DataFrame-to-DataFrame building blocks: cohorts, arm comparison, ordering, quantiles, normalisation, neighbours."""
