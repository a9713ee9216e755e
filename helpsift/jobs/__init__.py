"""Batch jobs exposed as CLI commands. Each reads input paths, writes its outputs and returns its main result."""
