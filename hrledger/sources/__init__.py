"""Readers and writers: HR documents, identity snapshots, lake tables and warehouse exports."""
