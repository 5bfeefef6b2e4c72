"""Writers: text folders, CSV tables, JDBC tables (append and transactional upsert) and
key-value hashes."""
