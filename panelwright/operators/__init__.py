"""DataFrame operators: measure alignment, home-value change, county attributes,
size-checked joins, exact medians, the digest split, training batches, the
network kernels and distributed training, metrics and data-quality reports."""
