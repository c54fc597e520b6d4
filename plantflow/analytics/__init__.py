"""Business reports on production, work orders, defects and stock."""
