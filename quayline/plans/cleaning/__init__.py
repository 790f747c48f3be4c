"""The five cleaning jobs and their audit actions."""
