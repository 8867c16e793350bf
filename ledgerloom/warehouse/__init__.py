"""Star schema constraints and the jobs that load, update and publish the warehouse."""
