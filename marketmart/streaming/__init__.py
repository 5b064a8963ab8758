"""Streaming jobs that update warehouse tables as files arrive.

No job sets a watermark, because rows can arrive weeks late and must not be dropped. Results are
independent of arrival order, batch size and restarts.
"""
