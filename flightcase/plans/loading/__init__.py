"""Pipelines that load raw text into typed warehouse tables with surrogate keys."""
