SELECT * FROM enriched WHERE conversion_type IS NOT NULL
