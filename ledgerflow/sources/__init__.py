"""Readers and landing of the raw inputs."""
