"""Multi-step batch jobs that write tables or publish views."""
