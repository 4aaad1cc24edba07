"""Resumable end-to-end pipelines that orchestrate the jobs for each layer."""
