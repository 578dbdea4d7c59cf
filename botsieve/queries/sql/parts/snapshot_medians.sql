-- The medians that stay frozen for updates.
WITH unfilled AS {drop_duplicates}
FROM {medians_taken}
