-- uses: retention_playbook
FROM retention_playbook
