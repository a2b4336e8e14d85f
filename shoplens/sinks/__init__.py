"""Writers: archives, CSV exports, keyed snapshot tables and JDBC tables."""
