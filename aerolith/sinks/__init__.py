"""Writers: observation and result tables, published messages."""
