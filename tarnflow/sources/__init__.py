"""Sources: the message topic and the landing folder of workbooks."""
