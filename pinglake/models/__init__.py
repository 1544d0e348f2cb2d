"""Statistical models of endpoint behaviour, fitted on the metrics lake."""
