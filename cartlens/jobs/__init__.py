"""End-to-end jobs. Modules that define ``add_options`` and ``execute`` are ``cartlens`` subcommands."""
