"""Readers and writers at the edges of the jobs: tables, provider responses, extracts, stores."""
