"""DataFrame operators over :class:`roomsafe.sources.Tables`."""
