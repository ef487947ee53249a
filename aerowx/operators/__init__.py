"""DataFrame -> DataFrame operators that the plans compose."""
