"""Where log lines come from: stored tables, text files, a socket, a replay."""

from logscope.sources.socket import socket_lines
from logscope.sources.tables import (
    read_access_log,
    read_live_log,
    read_status_labels,
    read_text_log,
    table_path,
)

__all__ = ["read_access_log", "read_live_log", "read_status_labels", "read_text_log", "socket_lines", "table_path"]
