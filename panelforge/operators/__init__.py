"""DataFrame-to-DataFrame operators of the panel: time series, enrichment, screening, audit."""
