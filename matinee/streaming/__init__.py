"""Streaming queries that keep ratings, recommendation lists and monitoring metrics up to date.

Each function takes a streaming DataFrame and a workspace and returns a ``Stream``: start its writer with any trigger,
or ``drain`` it. The checkpoint and tables share the workspace, so rerunning a stream in the same workspace resumes it.
Late events are always processed, so no stream uses a watermark.
"""
