from postwharf.cli import main

main()
