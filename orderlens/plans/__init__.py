"""Jobs that read and store layers, the nightly chain, the incremental merge, and ready-made queries."""
