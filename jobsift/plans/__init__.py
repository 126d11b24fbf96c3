"""Runnable jobs over a folder of tables: the daily run, the tracker refresh and one entry point per job."""
