SELECT row_no, player_id, contract_until AS contract_end,
       CASE WHEN NOT has_contract_text THEN 'missing' WHEN contract_until IS NULL THEN 'unreadable' ELSE 'parsed' END
           AS outcome,
       row_no IN (SELECT row_no FROM blocking_players) AS blocks_run
FROM typed_players
