"""Job entry points that read from and write to storage paths. Each is also a subcommand of `python -m normwright`."""
