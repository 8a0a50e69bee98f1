from wickflow.cli import main

main()
