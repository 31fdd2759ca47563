-- The streamed report equals the one over the full log.
SQL_INFORMATIONAL_INFLUENCE
