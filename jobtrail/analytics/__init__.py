"""Reports on job health, logs and stream traffic."""
