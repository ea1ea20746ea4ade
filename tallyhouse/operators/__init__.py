"""Domain-agnostic DataFrame operators. Each is exact and handles skew by spreading hot keys across tasks."""
