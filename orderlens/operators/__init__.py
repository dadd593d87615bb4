"""Multi-step DataFrame operators used by the reports and jobs."""
