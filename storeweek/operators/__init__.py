"""DataFrame -> DataFrame operators. None collects table data to the driver."""
