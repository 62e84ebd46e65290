"""Rerunnable jobs that read and write warehouse tables and validate their output."""
