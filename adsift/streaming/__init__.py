"""Structured Streaming jobs over arriving drops and queue records."""
from adsift.streaming.identify import stream_identify, stream_identify_job
from adsift.streaming.reuse import stream_name_reuse, stream_name_reuse_job

__all__ = [ "stream_identify", "stream_identify_job", "stream_name_reuse",
           "stream_name_reuse_job"
           ]
