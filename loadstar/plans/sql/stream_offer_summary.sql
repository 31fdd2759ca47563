-- The offer summary after streaming the whole log.
SQL_OFFER_SUMMARY
