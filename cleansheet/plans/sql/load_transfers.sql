SELECT * FROM clean_transfers
