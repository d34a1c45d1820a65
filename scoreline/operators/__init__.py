"""DataFrame operators shared by the jobs: ranking, end markers and routing."""
