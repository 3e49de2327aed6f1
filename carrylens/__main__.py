from carrylens.cli import main

main()
