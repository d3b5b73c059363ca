"""File and table readers, and writers that leave data consistent if a job is interrupted."""
