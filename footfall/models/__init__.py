"""Statistical models of traffic, errors and users, fitted and applied on the cluster."""
