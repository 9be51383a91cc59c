-- Station-file arrivals whose name the ledger lacks for weather_data.
SELECT f.file_id, f.delivery_id, f.file_name
FROM station_files f
WHERE suffix(f.file_name, '.txt') AND NOT starts_with(f.file_name, '_') AND NOT starts_with(f.file_name, '.')
  AND NOT EXISTS (SELECT 1 FROM checkpoints c
                  WHERE c.file_name = f.file_name AND c.target_table = 'weather_data')
