-- Survivors keeping the highest id per key (NULL keys one group).
SELECT id, listing_key, updated_at FROM listing_docs
QUALIFY row_number() OVER (PARTITION BY listing_key ORDER BY id DESC) = 1
