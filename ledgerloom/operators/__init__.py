"""DataFrame -> DataFrame operators over decoded sheet rows and cleaned tables."""
