"""Raw data ingestion: extract profiling, manually entered staging sheets and landed workbooks."""
