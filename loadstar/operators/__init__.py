"""Generic DataFrame-to-DataFrame operators; the workloads in ``plans`` configure them."""
