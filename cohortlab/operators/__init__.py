"""DataFrame operators: joins, integration, contracts, sampling, imputation,
features, profiling and diagnostics."""
